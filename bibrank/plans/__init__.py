"""Jobs: each function takes a session and paths and returns the job's DataFrame.

``graph`` (ranking and its steps), ``analytics`` (versions, quality, profiles,
leaderboards), ``names`` (entity and accent cleaning), ``coauthors``
(components, triangles), ``approx`` (sketches), ``iterative`` (converging and
resumable runs), ``link_prediction``, ``xml_jobs`` and ``xml_validation``
(XML folders), ``sinks`` (round trips).  ``sql/`` holds DuckDB statements of
what the exact jobs return, used by the tests.
"""
