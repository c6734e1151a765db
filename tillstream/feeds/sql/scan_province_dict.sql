SELECT province_code, province FROM provinces
