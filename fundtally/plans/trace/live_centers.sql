SELECT * FROM cost_center_master WHERE active = 't' AND length(rtrim(code, ' ')) = 16
