-- Expression: the whole seconds that a logged run took; null if its start time is unreadable.
if(regexp_full_match(job_start_time, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d\.\d{3}'),
   date_diff('second', try_cast(job_start_time AS timestamp), clock_time), NULL)
