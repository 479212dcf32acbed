SELECT * FROM purchase_plan
