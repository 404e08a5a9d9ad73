"""lakerecon: check that tables replicated into a data lake still agree with their source.

A replicated table arrives in the lake as a full-load snapshot plus insert/update/delete
change files. lakerecon compares row counts, distinct-key counts and key sums of the lake
copy with the source database, grades each difference, rebuilds current rows from the
change log, and offers drill-downs that show which keys lie behind a difference.
Everything is expressed as Spark DataFrame plans so that the work scales with the data.
"""

__version__ = "0.1.0"
