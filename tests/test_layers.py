import os

from conftest import sf

from demandlens.session import run_dir, shared_dir
from demandlens.sources.tables import LayerStore, drop_unnamed


def test_commit_and_ignore_partial_attempts(spark):
    root = run_dir(spark, "layer-test")
    store = LayerStore(spark, root)
    df = spark.read.parquet(f"{sf('sf0.001')}/theme_list.parquet")
    assert not store.is_complete("themes")
    # a stopped run left half a layer behind; it is never read as complete
    df.limit(5).write.parquet(f"{root}/themes/attempt-stopped")
    assert not store.is_complete("themes")
    out = store.ensure("themes", lambda: df)
    assert store.is_complete("themes") and out.count() == df.count()
    again = store.ensure("themes", lambda: df.limit(1))
    assert again.count() == df.count()


def test_shared_dir_is_the_checkpoint_folder(spark):
    folder = shared_dir(spark)
    assert folder and run_dir(spark, "x").startswith(folder.rstrip("/"))
    assert os.path.isdir(folder.replace("file:", ""))


def test_drop_unnamed(spark):
    df = spark.createDataFrame([(1, "a", None, None)], "PRODUCT_ID long, Vendor string, _c2 string, `Unnamed: 3` string")
    assert drop_unnamed(df).columns == ["PRODUCT_ID", "Vendor"]
