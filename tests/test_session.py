"""Session settings and shipping the package to executors."""

import os
import subprocess
import sys

from barrelscope.session import STATE_STORE_KEY, package_archive, ship_library


def test_package_is_registered_once_and_as_an_archive(spark):
    ship_library(spark)
    ship_library(spark)
    shipped = [f for f in spark.sparkContext.listFiles if "barrelscope" in f.rsplit("/", 1)[-1]]
    assert [f.rsplit("/", 1)[-1] for f in shipped] == ["barrelscope.zip"]


def test_package_imports_from_the_archive_alone(tmp_path):
    archive = package_archive(str(tmp_path))
    code = "import barrelscope.operators.regimes as m; print(m.__file__)"
    env = {**os.environ, "PYTHONPATH": archive}
    said = subprocess.run([sys.executable, "-c", code], cwd=tmp_path, env=env, capture_output=True, text=True, check=True)
    assert said.stdout.startswith(archive)


def test_configure_keeps_a_non_default_provider(spark):
    from barrelscope.session import configure
    chosen = spark.conf.get(STATE_STORE_KEY)
    assert chosen.endswith("RocksDBStateStoreProvider")
    configure(spark)
    assert spark.conf.get(STATE_STORE_KEY) == chosen
