from fraudlens.session import build_session, checkpoint_root, scratch_path, use_rocksdb_state


def test_scratch_folders_live_under_the_checkpoint_dir(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "job"), scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")


def test_session_builder_enables_adaptive_execution(spark):
    session = build_session()
    assert session is spark
    assert session.conf.get("spark.sql.adaptive.enabled") == "true"


def test_rocksdb_state_is_chosen_only_when_unset(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    try:
        spark.conf.unset(key)
        use_rocksdb_state(spark)
        assert spark.conf.get(key).endswith("RocksDBStateStoreProvider")
    finally:
        if before:
            spark.conf.set(key, before)
        else:
            spark.conf.unset(key)
