from rivulet.__main__ import main
from rivulet.catalog import JOBS
from rivulet.plans import shop
from tests.support import sf_dir, spark_rows


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    names = [line.split("\t")[0] for line in capsys.readouterr().out.splitlines()]
    assert names == sorted(JOBS)


def test_run_writes_the_job_result(spark, tmp_path):
    folder = sf_dir("sf0.001")
    assert main(["run", "hot_items_top3", "--tables", folder, "--out", str(tmp_path / "out")]) == 0
    assert spark_rows(spark.read.parquet(str(tmp_path / "out"))) == spark_rows(shop.hot_items_top3(spark, folder))
