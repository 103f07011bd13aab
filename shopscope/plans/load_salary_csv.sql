SELECT * FROM salary_reports
