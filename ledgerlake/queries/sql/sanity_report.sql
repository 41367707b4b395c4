SELECT statement, total_linhas,
    count(*)::INTEGER AS checks_total,
    count(*) FILTER (passed)::INTEGER AS checks_passed,
    coalesce(string_agg(check_name, ',' ORDER BY check_no) FILTER (NOT passed), '')
        AS failed_checks,
    approved
FROM all_checks JOIN table_overview USING (statement)
GROUP BY ALL
