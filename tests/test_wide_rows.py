"""All fields of a line are unquoted by one expression, and come out exact."""

from flight_lines import flight_line, lines_frame

from ontrack.operators.cleaning import read_flight_csv


def test_all_fields_are_unquoted_in_one_expression(spark):
    rows = read_flight_csv(lines_frame(spark, [flight_line(city='The "Windy", IL'), "too,short"]))
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1
    row = rows.first()
    assert rows.count() == 1 and len(row) == 59
    assert (row.OriginCityName, row.Carrier, row.DepTimeBlk, row.Trailing) == ('The "Windy", IL', "AA", "", "")
