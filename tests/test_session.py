from starlens.session import RECOMMENDED_CONF, run_folder, shared_root


def test_run_folders_are_fresh_and_below_the_shared_root(spark):
    root = shared_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b and a.startswith(f"{root}/starlens/job-") and b.startswith(f"{root}/starlens/job-")


def test_recommended_settings_pin_utc_and_adaptive_execution():
    assert RECOMMENDED_CONF["spark.sql.session.timeZone"] == "UTC"
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
