select * from fct_purchase_funnels
