"""wardline: outpatient reporting on Spark.

Daily visit counts by facility and arrival type, the chronic-care re-medication
check (visits whose diagnoses and drugs repeat the patient's previous visit),
the JSON delivery path to a facility dashboard and the receiving side's table
rules, all written as Spark DataFrame jobs.
"""

__version__ = "0.1.0"
