SELECT f.cnpj_cia, f.dt_refer,
    if(f.current_liabilities > 0, f.current_assets / f.current_liabilities, NULL) AS current_ratio,
    if(f.total_assets > 0, (f.current_liabilities + f.noncurrent_liabilities) / f.total_assets,
        NULL) AS debt_ratio,
    if(f.revenue > 0, f.gross_profit / f.revenue, NULL) AS gross_margin,
    if(f.revenue > 0, f.net_income / f.revenue, NULL) AS net_margin,
    if(f.equity > 0, f.net_income / f.equity, NULL) AS return_on_equity,
    if(e.revenue > 0, (f.revenue - e.revenue) / e.revenue, NULL) AS revenue_growth
FROM company_figures f
LEFT JOIN company_figures e
    ON e.cnpj_cia = f.cnpj_cia AND e.dt_refer_ano + 1 = f.dt_refer_ano
    AND e.dt_refer[5:] = f.dt_refer[5:]
