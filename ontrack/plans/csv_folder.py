"""From a folder of raw CSV files to the monthly delay report, through a fresh keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ontrack.operators import aggregates as agg
from ontrack.plans.loads import load_flight_table_from_csv
from ontrack.plans.table_reports import DEFAULT_YEAR, scan_table_year, stored_flights
from ontrack.sources.reports import write_report


class UnloadableLines(ValueError):
    """The folder holds lines that the keyed table can't take; ``lines`` names them."""

    def __init__(self, lines: DataFrame):
        super().__init__("the folder holds lines that cannot be loaded; the table is unchanged")
        self.lines = lines


def load_and_report(spark: SparkSession, csv_path: str, table_root: str, report_path: str,
                    year: int = DEFAULT_YEAR) -> DataFrame:
    """Load the raw CSV files below ``csv_path`` and write the year's report from the stored table.

    Every line is checked before the table is replaced; one that can't be loaded
    raises :class:`UnloadableLines`. Of lines with the same row key the last one
    stays, by landing time, path and place in the file. The report goes to
    ``report_path`` as ``carrier<TAB>text`` lines in six shards, carriers ascending.

    Returns the report: shard, carrier, month, line_no, n (flights counted) and text.
    """
    outcome = load_flight_table_from_csv(spark, csv_path, table_root)
    if not outcome.applied:
        raise UnloadableLines(outcome.rejected)
    # At most twelve rows per carrier.
    monthly = agg.monthly_mean(stored_flights(scan_table_year(spark, table_root, year), year)).cache()
    report = agg.table_report_lines(monthly).join(monthly.select("carrier", "month", "n"), ["carrier", "month"])
    write_report(report, report_path)
    return report.select("shard", "carrier", "month", "line_no", "n", "text")
