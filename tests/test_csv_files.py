import glob

from ledgerlens.plans import profiles
from ledgerlens.sources import store
from helpers import lines_folder


def test_csv_files_are_compressed_and_lose_nothing(spark, tmp_path):
    clean = profiles._stored_lines(spark, lines_folder(spark, tmp_path / "data"))
    path = str(tmp_path / "csv")
    store.write_clean_csv(clean, path)
    assert glob.glob(f"{path}/part-*.csv.gz") and not glob.glob(f"{path}/part-*.csv")
    back = store.read_clean_csv(spark, path)
    assert back.exceptAll(clean).isEmpty() and clean.exceptAll(back).isEmpty()
