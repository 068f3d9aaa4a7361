WITH segments AS (
  SELECT municipality, sum(if(field = 'malaria_child', val, 0)) AS child,
         sum(if(field = 'malaria_adult', val, 0)) AS adult,
         least(row_number() OVER (ORDER BY sum(val) DESC, municipality), 11)::INT AS segment_no
  FROM indicator_facts WHERE field IN ('malaria_child', 'malaria_adult') AND municipality <> ''
  GROUP BY municipality
)
SELECT segment_no, if(segment_no = 11, 'Other (' || count(*) || ')', min(municipality)) AS segment,
       sum(child) AS malaria_child, sum(adult) AS malaria_adult, sum(child + adult) AS total,
       total / nullif(sum(total) OVER (), 0) AS share
FROM segments GROUP BY segment_no
