-- uses: work_hours_report
SELECT "ID", "Osoba" FROM work_hours_report
