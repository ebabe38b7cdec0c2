SELECT feed, report, label, peak FROM reports
