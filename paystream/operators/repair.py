"""Repair quarantined messages that are damaged only in form.

Two repairs are safe because they cannot change what the sender meant: a number
sent as text, and the accepted currency in other letter case or padded with
spaces. Everything else stays as parsed, and the usual rules decide again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paystream.functions.payload import raw_event, text_field
from paystream.operators.landing import classify

NUMBER_AS_TEXT = r"\A *-?[0-9]+(\.[0-9]+)? *\z"
ACCEPTED_CURRENCY = r"\A *[Ii][Nn][Rr] *\z"


def repaired(quarantine: DataFrame) -> DataFrame:
    """Quarantined rows with repaired amount and currency, judged again; ``quarantined_for`` keeps the old reason."""
    columns = [c for c in quarantine.columns if c not in ("rejection_reason", "is_late")]
    # the parse sits inside a generator so that each text is parsed once
    rows = quarantine.select(
        *columns,
        F.col("rejection_reason").alias("quarantined_for"),
        F.inline(F.array(F.struct(raw_event(F.col("raw_json")).alias("_payload")))),
    )
    sent = text_field(F.col("_payload"), F.col("raw_json"), "amount")
    amount = F.when(sent.rlike(NUMBER_AS_TEXT), F.trim(sent).try_cast("double"))
    currency = F.when(F.col("currency").rlike(ACCEPTED_CURRENCY), F.lit("INR")).otherwise(F.col("currency"))
    mended = rows.withColumns({"amount": F.coalesce("amount", amount), "currency": currency}).drop("_payload")
    return classify(mended)
