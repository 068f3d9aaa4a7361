WITH runs AS (
  SELECT *, struct_pack(*COLUMNS(* EXCLUDE (loaded_at))) AS content FROM indicator_facts
)
SELECT real_date, source, field, val, region, state, district, municipality, facility, age_group, sex,
       patient_id
FROM runs
ANTI JOIN (FROM runs WHERE loaded_at < TIMESTAMPTZ '2021-12-01 00:00:00+00') previous
  ON runs.content IS NOT DISTINCT FROM previous.content
