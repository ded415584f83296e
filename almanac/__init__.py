"""almanac: Spark-native jobs for messy statistical data.

Weather observations, labour-force series, election and wage tables, a
fixed-width health survey, a road network and a development panel are read
as they are delivered, cleaned into typed tables and turned into answers with
DataFrame plans that Catalyst can optimise and executors can scale out.

Sub-packages:

* ``sources``    readers and writers for delimited, fixed-width and SQL sources
* ``functions``  Column expressions (cleaning, dates, text, vectors)
* ``operators``  reusable DataFrame operators (statistics, joins, graphs, ML)
* ``plans``      end-to-end jobs, one function per named query
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
