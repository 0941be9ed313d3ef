"""DuckDB SQL for label counts and categorical encoding of the lens exam dataset."""

LENS_LABEL_COUNTS = """
SELECT lens_label, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, lens_label)::INT AS frequency_rank
FROM lens_exams WHERE lens_label IS NOT NULL GROUP BY lens_label"""

LENS_ENCODE = """
SELECT * EXCLUDE (texts),
       (texts - list_count([age_group, prescription, astigmatic, tear_rate, lens_label]))::INT AS unmapped_values
FROM (SELECT exam_id,
             list_position(['young', 'pre-presbyopic', 'presbyopic'], e.age_group) - 1 AS age_group,
             list_position(['myope', 'hypermetrope'], e.prescription) - 1 AS prescription,
             list_position(['no', 'yes'], e.astigmatic) - 1 AS astigmatic,
             list_position(['reduced', 'normal'], e.tear_rate) - 1 AS tear_rate,
             list_position(['no lenses', 'soft', 'hard'], e.lens_label) - 1 AS lens_label,
             list_count([e.age_group, e.prescription, e.astigmatic, e.tear_rate, e.lens_label]) AS texts
      FROM lens_exams e)"""
