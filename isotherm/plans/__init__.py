"""The jobs, each a function ``(spark, data_dir) -> DataFrame``.

* ``deviation`` - per-month panel means against the global series
* ``composition`` - what the set of reporting countries does to the mean
* ``refresh``   - stored tables and report brought up to date with deliveries
* ``climate``   - climatologies, anomalies, trends, records, rankings, streaks
* ``spatial``   - cities and states against countries, hemispheres, bands
* ``stations``  - cities against their neighbours, corrections, return levels
* ``grids``     - five-degree cells: anomalies, hot spells, leading pattern
* ``basics``    - counts, repeated records, previews, samples, user functions
* ``quality``   - coverage, gaps, conflicts, revisions, current versions
* ``charts``    - chart points and axes
* ``landing``   - delivered CSV lines: ingestion, resends, matching, merges
* ``files``     - CSV to SQL to Parquet, decade-partitioned storage, JDBC
* ``models``    - sigma clipping and climate-zone clustering
* ``steps``     - single steps of the deviation analysis
"""

import sys

from pyspark import cloudpickle

# The few jobs with numpy code ship it to the Python workers by value, so workers
# need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
