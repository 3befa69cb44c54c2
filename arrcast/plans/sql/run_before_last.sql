SELECT (day - to_months(1))::DATE AS day FROM last_run
