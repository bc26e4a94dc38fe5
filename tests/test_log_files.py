"""Text files read in many splits keep the line numbers of their files."""

from __future__ import annotations

from tollway.sources.log_files import read_distance_file, read_log_files


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    texts = {f"2017-0{m}-cash.csv": [f"{m},{i},{'x' * (i % 40)}" for i in range(200 * m)] for m in (1, 2, 3)}
    for name, lines in texts.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n", encoding="utf-8")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    spark.conf.set("spark.sql.files.openCostInBytes", "10")
    try:
        read = read_log_files(spark, f"{tmp_path}/2017-*.csv")
        rows = read.collect()
        distances = read_distance_file(spark, f"{tmp_path}/2017-01-cash.csv").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert read.columns == ["line_id", "file_name", "line_no", "loaded_at", "line"]
    expected = sorted((name, i, line) for name, lines in texts.items() for i, line in enumerate(lines, 1))
    assert sorted((r.file_name, r.line_no, r.line) for r in rows) == expected
    assert len({r.line_id for r in rows}) == len(rows)
    assert sorted((r.line_no, r.line) for r in distances) == [(i, line) for n, i, line in expected if n == "2017-01-cash.csv"]
