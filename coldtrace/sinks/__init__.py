"""Writers: staging and position logs, fact table, archives, lake and BI exports."""
