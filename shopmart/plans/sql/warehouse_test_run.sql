select * from quality_report
