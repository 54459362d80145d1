"""An exact Jaccard self-join over word n-grams, using set-relation skipping.

Follows Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity
Join" (2017). ``skip_index`` skips entries in posting lists, ``families`` derives a set's matches
from those of a similar set, and ``join`` combines the two.
"""
