"""Build a calendar from the dates present in a table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, row_number


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct values of ``date_col`` with their ``day_number``, ``day_before`` and ``day_after``.

    The unpartitioned window holds one row per date, so its size does not depend on the table's row count.
    """
    date_window = Window.orderBy(date_col)
    return (
        df.select(date_col)
        .distinct()
        .withColumns(
            {
                "day_number": row_number().over(date_window),
                "day_before": lag(date_col).over(date_window),
                "day_after": lead(date_col).over(date_window),
            }
        )
    )
