SELECT *, retail - retail_ex_tax AS tax, retail_ex_tax - wholesale AS margin FROM side_by_side
