"""The list of channels that the edit monitor subscribes to."""

from pyspark.sql import DataFrame, SparkSession

from feedtide.functions import quoted

# Used when no subscription file is given.
DEFAULT_CHANNELS = (
    "#en.wikisource",
    "#en.wikibooks",
    "#en.wikinews",
    "#en.wikiquote",
    "#en.wikipedia",
    "#wikidata.wikipedia",
)


def read_subscription(
    spark: SparkSession, channels: str | DataFrame | None = None
) -> DataFrame:
    """Return the distinct subscribed channel names in the ``channel`` column.

    ``channels`` is the path of a text file with one channel per line, a single-column DataFrame of such
    lines, or None for the defaults. One leading '#' is stripped from each line and empty results are
    dropped; case and whitespace are preserved. A file with no valid lines yields an empty subscription.
    """
    if channels is None:
        lines_df = spark.sql(
            "VALUES " + ", ".join(f"({quoted(line)})" for line in DEFAULT_CHANNELS)
        )
    elif isinstance(channels, str):
        lines_df = spark.read.text(channels)
    else:
        lines_df = channels
    return (
        lines_df.toDF("line")
        .selectExpr("if(startswith(line, '#'), substr(line, 2), line) AS channel")
        .filter("channel != ''")
        .distinct()
    )
