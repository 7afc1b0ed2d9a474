SELECT * FROM share_pairs
