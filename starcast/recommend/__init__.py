"""Exact top-k search over the unrated businesses in each user's home city, without a cross join.

1. Businesses that reach the same leaves in every tree share a leaf signature (`kind`). They tie
   for every user and the smaller id wins, so only the first few per signature are needed. These
   are sorted into blocks of similar features, highest-rated first (`catalogue`).
2. Every user is scored against the first block to get a score threshold. For each other block,
   the trees give an upper bound from its feature ranges, and the block is pruned if that bound is
   below the user's threshold (`forest`, `search`). Bounds loosen as tree count and depth grow.
3. Pairs are scored in tiles of bounded size, which emit only each user's top k (`tiles`).
4. A tip can change a pair's score regardless of signature, so tipped pairs join the shortlist
   directly. The model itself then scores the shortlist for the final ranking (`search`).
"""
