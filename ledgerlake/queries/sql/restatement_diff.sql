WITH accounts AS (
    SELECT _origem_tabela, cnpj_cia, dt_refer, versao, cd_conta, sum(vl_conta_tratado) AS amount
    FROM current_year_lines
    GROUP BY ALL
), filed AS (
    SELECT DISTINCT _origem_tabela, cnpj_cia, dt_refer, versao FROM accounts
), steps AS (
    SELECT _origem_tabela, cnpj_cia, dt_refer, n.versao,
        max(o.versao::INTEGER)::VARCHAR AS previous_versao
    FROM filed n JOIN filed o USING (_origem_tabela, cnpj_cia, dt_refer)
    WHERE o.versao::INTEGER < n.versao::INTEGER
    GROUP BY ALL
), newer AS (
    SELECT s.*, cd_conta, amount AS new_amount, true AS in_new
    FROM steps s JOIN accounts USING (_origem_tabela, cnpj_cia, dt_refer, versao)
), older AS (
    SELECT s.*, cd_conta, amount AS old_amount, true AS in_old
    FROM steps s JOIN accounts a USING (_origem_tabela, cnpj_cia, dt_refer)
    WHERE a.versao = s.previous_versao
)
SELECT _origem_tabela, cnpj_cia, dt_refer, versao, previous_versao, cd_conta,
    CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed' ELSE 'changed' END
        AS difference_kind,
    old_amount, new_amount
FROM newer
FULL JOIN older USING (_origem_tabela, cnpj_cia, dt_refer, versao, previous_versao, cd_conta)
WHERE in_old IS DISTINCT FROM in_new OR old_amount IS DISTINCT FROM new_amount
