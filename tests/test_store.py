"""Writing tables into many folders."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from quarry.plans.scans import write_shipper_folders


def lines_by_folder(root):
    """The header and the sorted rows of each folder."""
    found = {}
    for path in glob.glob(f"{root}/*/part-*"):
        with open(path, encoding="utf-8", newline="") as f:
            header, *rows = f.read().splitlines()
        folder = found.setdefault(os.path.basename(os.path.dirname(path)), (header, []))
        assert folder[0] == header
        folder[1].extend(rows)
    return {folder: (header, sorted(rows)) for folder, (header, rows) in found.items()}


def test_shipper_folders_hold_what_spark_writes_in_one_file_each(spark, scratch):
    id = F.col("id")
    df = spark.range(3000).select(
        F.when(id % 50 != 7, F.when(id < 1000, 5).otherwise(id % 400)).alias("shipper_id"), id.alias("parcel_id"),
        F.when(id % 3 == 0, 'a "b", ü').when(id % 3 == 1, "").alias("tracking_no"),
        F.when(id % 4 > 0, F.timestamp_micros(id * 1_234_567_891)).alias("picked_up_at"), F.when(id % 5 > 0, id / 7).alias("transit_hours"))
    write_shipper_folders(df, f"{scratch}/extract")
    df.write.partitionBy("shipper_id").options(header="true", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{scratch}/spark")
    assert lines_by_folder(f"{scratch}/extract") == lines_by_folder(f"{scratch}/spark")
    assert os.path.exists(f"{scratch}/extract/_SUCCESS")
    # Nothing else is created for a shipper; only a large one, and those at the bounds of tasks, have several files.
    files = [os.listdir(folder) for folder in glob.glob(f"{scratch}/extract/shipper_id=*")]
    assert len(files) == 393 and sum(map(len, files)) <= 393 + 8
    with pytest.raises(FileExistsError):
        write_shipper_folders(df, f"{scratch}/extract")
