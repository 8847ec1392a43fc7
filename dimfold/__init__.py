"""dimfold: dimensional and fact data modelling on Spark DataFrames.

Cumulative dimensions, slowly changing dimensions, a property graph built from
relational tables, deduplicated fact tables, activity date lists and bitmaps,
and monthly metric arrays, all as DataFrame-to-DataFrame operators built from
Spark's own expressions.
"""

__version__ = "0.1.0"
