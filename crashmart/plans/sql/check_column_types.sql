SELECT table_name, file_name, line_no, column_name, raw_value, problem FROM $declared_fields WHERE problem IS NOT NULL
