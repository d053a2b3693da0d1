from immostar.session import configure_for_input


def test_settings_made_before_are_left_alone(spark, scratch_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "5")
    session.conf.unset("spark.sql.files.maxPartitionBytes")
    applied = configure_for_input(session, [scratch_dir])
    assert session.conf.get("spark.sql.shuffle.partitions") == "5" and "spark.sql.shuffle.partitions" not in applied
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == applied["spark.sql.files.maxPartitionBytes"]
