from isotherm import __main__ as cli
from isotherm.session import RECOMMENDED_SETTINGS, apply_recommended_settings, scratch_dir


def test_recommended_settings_leave_explicit_values(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64m")
    applied = apply_recommended_settings(spark)
    assert "spark.sql.adaptive.advisoryPartitionSizeInBytes" not in applied
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "64m"
    assert set(applied) <= set(RECOMMENDED_SETTINGS)
    assert apply_recommended_settings(spark) == {}
    for key in [*applied, "spark.sql.adaptive.advisoryPartitionSizeInBytes"]:
        spark.conf.unset(key)


def test_scratch_dir_is_the_checkpoint_folder(spark):
    assert scratch_dir(spark) == spark.sparkContext.getConf().get("spark.checkpoint.dir").rstrip("/")


def test_command_line_lists_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out
    assert "largest_deviation:" in out and "warming_trend_by_country:" in out
    assert len(cli.available_jobs()) >= 70
