"""Learned models beat the predict-the-mean baseline on held-out rows."""

import os

from opsframe.plans import fleet, hospital
from opsframe.plans.models import refusal_forecast, repair_time_model


def test_refusal_forecast_beats_baseline(spark, data_root):
    sw = hospital.read_services_weekly(spark, os.path.join(data_root, "sf0.01"))
    m = refusal_forecast(sw).first()
    assert m.test_rows > 0 and m.train_rows > m.test_rows
    assert m.mae < m.baseline_mae and m.rmse < m.baseline_rmse


def test_repair_time_model_beats_baseline_mae(spark, data_root):
    c = fleet.clean_log(fleet.read_raw(spark, os.path.join(data_root, "sf0.001")))
    m = repair_time_model(c).first()
    assert m.test_rows > 0 and m.train_rows > m.test_rows
    assert m.mae < m.baseline_mae
