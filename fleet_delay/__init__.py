"""Transit delay analytics on Spark.

The package reads a static timetable (stop_times and its sibling tables) and
vehicle position reports ("pings"), matches every ping to its scheduled call,
derives time, route, motion and delay features, trains and applies a
random-forest delay model with MLlib, and produces network-wide route and stop
reports.  Every step is a lazy ``DataFrame -> DataFrame`` transformation, so a
whole report is one Catalyst plan.

Layout:

* ``functions``  column expressions (clock parsing, local time, feature bands)
* ``sources``    readers and writers of timetable, ping, dump and feed tables
* ``operators``  matching, delay windows, features, aggregates, rankings
* ``modeling``   feature encoding, hold-out split, forest training and scoring
* ``plans``      end-to-end jobs over a data directory
* ``streaming``  Structured Streaming ingest, matching and windowed reports
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
