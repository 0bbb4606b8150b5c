"""hostsift: a Spark engine that compiles domain blocklists.

Feeds in hosts, Adblock and bare-domain syntax are parsed into domains, deduplicated across
sources, filtered by an allowlist and exported as two hosts files (general sources only, and
all sources).  Around that compile sit reports on what each source contributes, per-feed
change tracking by content hash, stale-source retirement, change-gated refreshes and
streaming variants of the state keeping.  Every operator is a DataFrame-to-DataFrame
function, so Catalyst plans and distributes the work.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run on executors (Pandas UDF bodies) are shipped by value with
# each job, so executors need only pyspark, pandas and numpy, not an installed copy of hostsift.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
