"""DuckDB SQL stating what the lookup loads and staff demo return."""

from pigeon.plans.sql_common import LOOKUP, digits

SPAM_LIST_LOAD = f"""SELECT spam_norm, count(DISTINCT spamPhoneNo) AS spelling_count, count(*) AS entry_count
FROM (SELECT spamPhoneNo, {digits('spamPhoneNo')} AS spam_norm FROM spam_numbers)
WHERE spam_norm <> '' GROUP BY spam_norm"""

COUNTRY_LOOKUP_LOAD = f"""WITH {LOOKUP}
SELECT country, latitude, longitude, name, lookup_rows FROM lookup"""

SALARY_THRESHOLD_FILTER = "SELECT id, name, salary, department FROM employees WHERE salary >= 4000"

SALARY_AVG_MAX = "SELECT avg(salary) AS avg_salary, max(salary) AS max_salary FROM employees"

EMPLOYEES_DEPARTMENTS_LEFT_JOIN = """SELECT e.id, e.name, e.salary, e.department, d.id AS department_id,
       d.name AS department_name
FROM employees e LEFT JOIN departments d ON e.department = d.id"""

DEPARTMENT_SALARY_SUMMARY = """SELECT d.id AS department_id, d.name, count(e.id) AS employees,
       avg(e.salary) AS avg_salary, max(e.salary) AS max_salary
FROM departments d LEFT JOIN employees e ON e.department = d.id GROUP BY d.id, d.name"""

EMPLOYEES_WITHOUT_DEPARTMENT = """SELECT id, name, salary, department,
       CASE WHEN department IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM employees WHERE department IS NULL OR department NOT IN (SELECT id FROM departments)"""

TOPIC_PARTITION_SUMMARY = """WITH b AS (
  SELECT 'raw_topic' AS source, topic, partition, "offset", timestamp, value FROM raw_topic
  UNION ALL SELECT 'enriched_topic', topic, partition, "offset", timestamp, value FROM enriched_topic
)
SELECT source, topic, partition, count(*) AS records, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min(timestamp) AS first_publish, max(timestamp) AS last_publish, count_if(value IS NULL) AS null_values
FROM b GROUP BY ALL"""
