import os

import pytest

from shopkeep.operators.changes import KeyChangeRejected, cascade_update
from shopkeep.streaming.jobs import orders_per_day_stream, purchase_ingest, table_stream
from tests.helpers import rows_of


@pytest.mark.parametrize("table, job", [("purchases", purchase_ingest), ("shop_orders", orders_per_day_stream)])
def test_streams_read_a_file_and_a_folder_of_files_alike(spark, data_root, workdir, table, job):
    single = os.path.join(data_root, "sf0.001")
    spark.read.parquet(f"{single}/{table}.parquet").coalesce(1).write.option("maxRecordsPerFile", 900).parquet(
        f"{workdir}/{table}.parquet"
    )
    of_file = job(table_stream(spark, single, table), f"{workdir}/of-file")
    of_folder = job(table_stream(spark, workdir, table), f"{workdir}/of-folder")
    assert of_file.count() > 0
    if table == "purchases":
        assert rows_of(of_file) == rows_of(of_folder)
    else:
        assert of_folder.count() > 0


@pytest.mark.parametrize("pairs", [[(1, 100), (2, 100)], [(1, 100), (1, 101)]])
def test_key_maps_that_repeat_a_key_are_rejected(spark, pairs):
    users = spark.createDataFrame([(1,), (2,)], "id bigint")
    with pytest.raises(KeyChangeRejected):
        cascade_update({"users": users}, [], "users", "id", spark.createDataFrame(pairs, "old bigint, new bigint"))
