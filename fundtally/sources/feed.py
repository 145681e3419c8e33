"""Parse and validate the text change feed of ledger corrections."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, trim, when

from fundtally.functions.dates import parse_timestamp
from fundtally.functions.money import parse_amount
from fundtally.operators.corrections import DELETE, INSERT, UPDATE
from fundtally.operators.quarantine import STATUS_OK


def parse_feed(feed: DataFrame) -> DataFrame:
    """Drop exact duplicates, parse ``posted_at`` and ``amount``, and add a validation ``status``.

    The status is ``ok`` or the first rejection reason. Deletes do not require a date or amount.
    """
    change_type = col("change_type")
    status = (
        when(
            change_type.isNull() | ~change_type.isin(INSERT, UPDATE, DELETE), "bad_type"
        )
        .when(isnull("entry_id"), "no_entry")
        .when(change_type == DELETE, STATUS_OK)
        .when(isnull("posted_at"), "bad_date")
        .when(isnull("amount"), "bad_amount")
        .otherwise(STATUS_OK)
    )
    parsed_columns = {
        "posted_at": parse_timestamp("posted_text"),
        "amount": parse_amount(trim("amount_text")),
    }
    return feed.distinct().withColumns(parsed_columns).withColumn("status", status)
