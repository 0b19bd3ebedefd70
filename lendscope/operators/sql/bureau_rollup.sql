SELECT * FROM bureau_rollup
