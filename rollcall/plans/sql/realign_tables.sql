SELECT *, (user_id = address_id AND address_id = login_id AND login_id = contact_id) IS TRUE AS ids_agree FROM aligned
