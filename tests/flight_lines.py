"""Build delivered on-time lines in the 56-field layout for tests.

All carriers, airports, cities and values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

LINE_DDL = "line_id bigint, landing_id bigint, file_name string, line_no int, landed_at timestamp_ntz, line string"


def q(text: str) -> str:
    return '"' + text.replace('"', '""') + '"'


def flight_line(year="2007", month="1", date="2007-01-05", carrier="AA", origin="ORD", dest="LAX",
                delay="10.00", cancelled="0.00", tail="N100AA", dep="1400", extra_fields=0,
                city="Chicago, IL") -> str:
    """One record: numbers bare, text quoted, a comma inside the origin city, a trailing comma."""
    f = [""] * 56
    f[0], f[1], f[2], f[3], f[4] = year, "1", month, "5", "5"
    f[5] = q(date) if date else ""
    f[6], f[7], f[8], f[9], f[10] = q(carrier), "19805", q(carrier.strip()), q(tail), q("259")
    f[11], f[12], f[13], f[14], f[15], f[16] = q(origin), q(city), q("IL"), q("17"), q("Illinois"), "41"
    f[17], f[18], f[19], f[20], f[21], f[22] = q(dest), q("Los Angeles, CA"), q("CA"), q("06"), q("California"), "91"
    f[23], f[24], f[25], f[26] = q(dep), q(dep), "0.00", "0.00"
    f[36], f[37], f[41], f[43], f[48] = delay if delay not in ("", "n/a") else "", delay, cancelled, "0.00", "1745.00"
    return ",".join(f + [""] * extra_fields)


def lines_frame(spark: SparkSession, lines: list[str], file_name: str = "ontime/2007-01/t-b0000.csv",
                landing_id: int = 0, landed_at: dt.datetime = dt.datetime(2007, 2, 1, 12, 0)) -> DataFrame:
    rows = [(i, landing_id, file_name, i + 1, landed_at, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, LINE_DDL)


# The 2007 sample: five WN flights from IND, all dated 2007-10-02.
SAMPLE_2007 = [
    flight_line("2007", "4", "2007-10-02", "WN", "IND", "MDW", "30.00"),
    flight_line("2007", "4", "2007-10-02", "WN", "IND", "MDW", "0.00"),
    flight_line("2007", "5", "2007-10-02", "WN", "IND", "MDW", "0.00"),
    flight_line("2007", "5", "2007-10-02", "WN", "IND", "MDW", "0.00"),
    flight_line("2007", "6", "2007-10-02", "WN", "IND", "PHX", "0.00"),
]

# Edge cases, in input order (year, month, date, carrier, origin, dest, delay, cancelled).
EDGE_ROWS = [
    ("2007", "1", "2007-01-05", "AA", "ORD", "LAX", "10.00", "0.00"),
    ("2007", "1", "2007-01-05", "AA", "ORD", "SFO", "11.00", "0.00"),
    ("2007", "1", "2007-01-06", "AA", "ORD", "LAX", "0.00", "0.00"),
    ("2007", "3", "2007-03-01", "AA", "JFK", "LAX", "4.00", "0.00"),
    ("2007", "3", "2007-03-02", "AA", "JFK", "LAX", "4.00", "0.00"),
    ("2007", "3", "2007-03-03", "AA", "JFK", "LAX", "5.00", "0.00"),
    ("2007", "12", "2007-12-01", "WN", "IND", "MDW", "30.00", "0.00"),
    ("2007", "12", "2007-12-01", "WN", "IND", "PHX", "", "1.00"),
    ("2007", "2", "2007-02-01", "9E", "MSP", "DTW", "-2.50", "0.00"),
    ("2008", "1", "2008-01-01", "AA", "ORD", "LAX", "99.00", "0.00"),
    ("2007", "13", "2007-01-07", "AA", "ORD", "LAX", "99.00", "0.00"),
    ("2007", "0", "2007-01-08", "AA", "ORD", "LAX", "99.00", "0.00"),
    ("2007", "4", "", "AA", "ORD", "LAX", "99.00", "0.00"),
    ("2007", "4", "2007-04-02", "", "ORD", "LAX", "99.00", "0.00"),
    ("2007", "4", "2007-04-03", "AA", "ORD", "", "99.00", "0.00"),
    ("2007", "4", "2007-04-04", "AA", "ORD", "LAX", "n/a", "0.00"),
    ("2007", "4", "2007-04-05", "AA", "ORD", "LAX", "99.00", "0"),
    ("02007", "5", "2007-05-01", "UA", "SFO", "DEN", "8.00", "0.00"),
]
EDGE_LINES = [flight_line(*row) for row in EDGE_ROWS]

HEADER = ",".join(q(n) for n in [
    "Year", "Quarter", "Month", "DayofMonth", "DayOfWeek", "FlightDate", "UniqueCarrier", "AirlineID",
    "Carrier", "TailNum", "FlightNum", "Origin", "OriginCityName", "OriginState", "OriginStateFips",
    "OriginStateName", "OriginWac", "Dest", "DestCityName", "DestState", "DestStateFips", "DestStateName",
    "DestWac", "CRSDepTime", "DepTime", "DepDelay", "DepDelayMinutes", "DepDel15", "DepartureDelayGroups",
    "DepTimeBlk", "TaxiOut", "WheelsOff", "WheelsOn", "TaxiIn", "CRSArrTime", "ArrTime", "ArrDelay",
    "ArrDelayMinutes", "ArrDel15", "ArrivalDelayGroups", "ArrTimeBlk", "Cancelled", "CancellationCode",
    "Diverted", "CRSElapsedTime", "ActualElapsedTime", "AirTime", "Flights", "Distance", "DistanceGroup",
    "CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay",
]) + ","
