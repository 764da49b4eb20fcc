"""Measure shuffle write and input row counts from Spark stage metrics."""


def measure_shuffled_rows(spark, action):
    """Return the result of ``action()`` and the number of shuffle rows that it wrote."""
    return _measure_rows(spark, action, lambda stage: stage.shuffleWriteRecords())


def measure_scanned_rows(spark, action):
    """Return the result of ``action()`` and the number of rows that it scanned."""
    return _measure_rows(spark, action, lambda stage: stage.inputRecords())


def _measure_rows(spark, action, get_row_count):
    counts_before = _get_row_counts_by_stage(spark, get_row_count)
    result = action()
    counts_after = _get_row_counts_by_stage(spark, get_row_count)
    return result, sum(
        count
        for stage_id, count in counts_after.items()
        if stage_id not in counts_before
    )


def _get_row_counts_by_stage(spark, get_row_count):
    context, jvm = spark._jsc.sc(), spark._jvm
    context.listenerBus().waitUntilEmpty()
    no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
    scala_stages = context.statusStore().stageList(
        None, False, False, no_quantiles, None
    )
    java_stages = jvm.scala.jdk.javaapi.CollectionConverters.asJava(scala_stages)
    return {stage.stageId(): get_row_count(stage) for stage in java_stages}
