SELECT file, line_no, line FROM access_log WHERE contains(line, 'error')
