import gzip
import os
import tempfile

from parkgrid.sources.meter_feed import scan_text_files


def _write_files(folder):
    # Made-up lines of varying length; a few are blank or end in a carriage return.
    lines = []
    for i in range(60_000):
        if i % 997 == 0:
            lines.append("")
        elif i % 1013 == 0:
            lines.append(f"line {i}\r")
        else:
            lines.append(f"line {i} " + "x" * (i % 37))
    os.makedirs(os.path.join(folder, "plain", "a"), exist_ok=True)
    os.makedirs(os.path.join(folder, "packed", "a"), exist_ok=True)
    body = "".join(line + "\n" for line in lines).encode()
    with open(os.path.join(folder, "plain", "a", "big.csv"), "wb") as handle:
        handle.write(body)
    with gzip.open(os.path.join(folder, "packed", "a", "big.csv.gz"), "wb") as handle:
        handle.write(body)
    return lines


def test_line_numbers_survive_many_splits_and_gzip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    lines = _write_files(folder)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024))
    try:
        plain = scan_text_files(spark, os.path.join(folder, "plain"))
        splits = (
            spark.read.option("recursiveFileLookup", "true")
            .text(os.path.join(folder, "plain"))
            .rdd.getNumPartitions()
        )
        assert splits > 4
        for scanned in (plain, scan_text_files(spark, os.path.join(folder, "packed"))):
            got = {(r.file_name, r.line_number): r.value for r in scanned.collect()}
            assert got == {("a/big.csv", n + 1): line for n, line in enumerate(lines)}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
