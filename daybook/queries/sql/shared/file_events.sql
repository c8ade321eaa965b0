SELECT * EXCLUDE (line_no) FROM ($valid_lines)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no DESC) = 1
