"""An exact Jaccard similarity self-join on word shingles that uses set relations to skip comparisons.

This is a distributed implementation of Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in
Exact Set Similarity Join" (2017):

- ``sets`` sorts each document's shingles by ascending corpus frequency.
- ``index`` generates candidates from an inverted index of set prefixes, skipping blocks by position.
- ``lots`` delta-encodes highly similar sets against a pivot and derives their results from the pivot's.
- ``cores`` resolves all pairs in a near-duplicate cluster by comparing each member with its centre once.
"""

from terracut.llm.jaccard.join import drop_near_duplicates, jaccard_join

__all__ = ["drop_near_duplicates", "jaccard_join"]
