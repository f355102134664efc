"""cofriends: common friends of every pair of people, as Spark jobs.

Given each person's friend list (exported text lines or API pages), the
library finds the friends that pairs of people have in common, either for
the whole graph through an inverted index or for the members of a roster,
and writes the answer as text or returns it as a DataFrame.  Everything is
built from Spark's DataFrame operations so that Catalyst plans it and the
work spreads over the cluster.
"""

__version__ = "0.1.0"
