"""bibrank: rank the authors and venues of a bibliography with Spark.

The library turns bibliography records (XML files or a publication table)
into a co-authorship and author-to-venue graph and scores its nodes with a
fixed-round PageRank.  Every step is a DataFrame-in, DataFrame-out function
built from Spark's own functions, so the caller owns the session and
Catalyst plans the work.
"""

__version__ = "0.1.0"
