"""Models read stored features, so that no pass over them parses delivered lines again."""

from flight_lines import flight_line, lines_frame

from ontrack.operators import models
from ontrack.operators.cleaning import eligible


def features(spark):
    lines = [flight_line(month=str(month), delay=delay) for month in range(1, 13) for delay in ("3.00", "40.00", "9.00")]
    return models.schedule_features(eligible(lines_frame(spark, lines), 2007))


def test_delay_predictions_are_stored(spark):
    scored, rmse = models.delay_regression(features(spark))
    assert scored.inputFiles() and scored.count() == 9 and rmse > 0


def test_late_arrival_scores_are_stored(spark):
    scored, auc = models.late_arrival_model(features(spark))
    assert scored.inputFiles() and scored.count() == 9 and auc is not None
