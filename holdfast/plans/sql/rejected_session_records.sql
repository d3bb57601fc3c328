SELECT file_name, line_no, problem, line_text FROM $export_records WHERE problem IS NOT NULL
