"""logtally: access-log reports, word counts and active-client tracking on Spark.

The library is a set of plain ``DataFrame -> DataFrame`` operators that serve stored
tables and Structured Streaming alike:

* ``functions``  column expressions (log-line parsing, word normalisation, time keys,
  IPv4 arithmetic, UTF-8 repair);
* ``sources``    readers for stored tables, topic messages, line streams and replays;
* ``operators``  the data work: event parsing, geolocation range join, reports, word
  counts, sliding windows, sketches, the active-client state machine;
* ``sinks``      text records, idempotent counter tables and per-batch callbacks;
* ``streaming``  the long-running jobs built from the operators;
* ``plans``      ready-made jobs over a folder of tables, one function per report.
"""

__version__ = "0.1.0"
