SELECT DISTINCT id, af_id, province_id, city_id, district_id, address, so2_value, so2_aqi, co_value, co_aqi, spm_value, spm_aqi, aqi, confirm_datetime, gm_id, fd_tel, information, remarks, snapshot_pos FROM statistics_snapshot WHERE id IS NOT NULL AND af_id IS NOT NULL
