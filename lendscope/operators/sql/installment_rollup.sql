SELECT * FROM installment_rollup
