-- Every history row, repeats kept.
SELECT * FROM estimate_history
