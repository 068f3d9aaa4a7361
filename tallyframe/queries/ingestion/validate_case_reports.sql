WITH judged AS (
  SELECT *, try_strptime(regexp_extract(COLUMNS('^dt_(sin_pri|evoluca)$'), '^\d\d/\d\d/\d{4}$'),
                         '%d/%m/%Y') IS NULL AS 'no_\1'
  FROM case_reports
)
SELECT []::VARCHAR[] AS missing,
       ['extract_year', 'dt_notific', 'dt_coleta', 'dt_interna', 'dt_entuti', 'dt_saiduti',
        'sg_uf', 'cs_raca', 'observa'] AS extra,
       count(*) AS row_count,
       count(*) FILTER (no_sin_pri) AS bad_dt_sin_pri,
       count(*) FILTER (no_evoluca AND dt_evoluca <> '') AS bad_dt_evoluca,
       count(*) FILTER (regexp_full_match(co_mun_res, '\d{6,7}') IS NOT TRUE) AS bad_co_mun_res,
       count(*) FILTER (regexp_full_match(nu_idade_n, ' *(\+?\d+|-0+) *') IS NOT TRUE)
         AS bad_nu_idade_n
FROM judged
