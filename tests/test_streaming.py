"""Streaming jobs over files written by the test, run in two waves on one
checkpoint. The readings are made up for the test: a BOM, a carriage
return, a repeated header, an empty reading, junk and a NaN."""

import os
import time

from isotherm.sources import landing

HEADER = "dt,AverageTemperature,AverageTemperatureUncertainty,Country"
WAVE_ONE = {
    "landing/by_country/2016-08-01/a.csv": ["\ufeff" + HEADER, "1990-01-01,10.0,0.1,Aland", "1990-01-01,20.0,0.1,Brazil\r",
                                             "", "1990-02-01,,0.2,Aland"],
    "landing/by_country/2016-08-02/b.csv": [HEADER, "1990-02-01,abc,0.2,Brazil", HEADER, "1990-03-01,7.5,0.1,Aland"],
}
WAVE_TWO = {
    "landing/by_country/2016-09-01/c.csv": [HEADER, "1990-01-01,nan,0.1,Chile", "1990-3-1, 2.5 ,0.3,Brazil",
                                             "1990-02-30,1.0,0.1,Chile"],
}


def _write(root, files, start):
    for i, (name, lines) in enumerate(sorted(files.items())):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))
        os.utime(path, (start + i * 60, start + i * 60))


def test_file_is_cut_once_not_for_every_line(spark):
    files = spark.range(1).selectExpr("concat('/in/landing/', id) AS path", "now() AS modified", "concat(id, '\n\nb\n') AS value")
    lines = landing.file_lines(files, "/in")
    above, below = lines._jdf.queryExecution().optimizedPlan().toString().split("Generate", 1)
    assert "split(" not in above and "split(" in below
    assert [(r.line_no, r.line, r.first_line) for r in lines.collect()] == [(1, "0", "0"), (2, "", "0"), (3, "b", "0")]
