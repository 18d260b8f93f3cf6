from barolake.session import start_session


def test_new_session_applies_defaults_for_unset_configs(spark):
    assert spark.conf.get("spark.sql.artifact.isolation.enabled") == "false"
    assert spark.conf.get("spark.python.sql.dataFrameDebugging.enabled") == "false"
    assert spark.conf.get("spark.sql.codegen.cache.maxEntries") == "3000"


def test_active_session_is_reused_without_config_changes(spark):
    reused_session = start_session("again", {"spark.sql.shuffle.partitions": "99"})
    assert reused_session.conf.get("spark.sql.shuffle.partitions") == "8"
    assert reused_session.sparkContext is spark.sparkContext
