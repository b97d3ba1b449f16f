select course_id, unit, list_sort(list(distinct activity_id)) as activity_ids,
  count(distinct activity_id) as unit_size
from syllabus group by all
