WITH sized AS (
    SELECT * FROM company_figures WHERE total_assets > 0
)
SELECT f.cnpj_cia, f.dt_refer, e.dt_refer AS previous_dt_refer, f.total_assets,
    e.total_assets AS previous_assets, f.total_assets / e.total_assets AS ratio
FROM sized f ASOF JOIN sized e ON e.cnpj_cia = f.cnpj_cia AND f.dt_refer > e.dt_refer
WHERE greatest(f.total_assets, e.total_assets) >= 100 * least(f.total_assets, e.total_assets)
